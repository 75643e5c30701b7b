CASE WHEN @number($x) IS NOT NULL THEN try_cast(trunc(try_cast(@strip($x) AS DECIMAL(38, 18))) AS BIGINT) END
