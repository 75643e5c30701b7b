CASE WHEN regexp_full_match($x, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}') THEN try_strptime($x, '%d/%m/%Y')::DATE END
