CASE WHEN regexp_full_match(@first_word($x), '[1-9][0-9]{3}[-/][0-9]{1,2}[-/][0-9]{1,2}')
     THEN strftime(try_strptime(@first_word($x), ['%Y-%m-%d', '%Y/%m/%d']), '%d/%m/%Y')
     WHEN regexp_full_match(@first_word($x), '[0-9]{1,2}[-/][0-9]{1,2}[-/][1-9][0-9]{3}')
     THEN strftime(try_strptime(@first_word($x), ['%m/%d/%Y', '%d/%m/%Y', '%m-%d-%Y', '%d-%m-%Y']), '%d/%m/%Y') END
