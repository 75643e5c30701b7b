regexp_replace(@strip($x), '[\t-\r\x{85}\pZ]+', ' ', 'g')
