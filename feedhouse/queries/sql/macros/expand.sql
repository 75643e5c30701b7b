-- Without look-behind a match consumes the character before it, so the rule runs twice to catch direct neighbours.
-- U+0001 keeps the expansion apart from the next word until then.
replace(regexp_replace(regexp_replace($x,
    '(^|[^\pL\pN_])$y', '\1$z' || chr(1) || '\2', 'g'),
    '(^|[^\pL\pN_])$y', '\1$z' || chr(1) || '\2', 'g'), chr(1), '')
