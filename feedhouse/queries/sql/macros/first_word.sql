regexp_extract(@strip($x), '^[^ T]*')
