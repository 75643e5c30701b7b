CASE WHEN regexp_full_match(@strip($x), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(@strip($x) AS DOUBLE))
     THEN try_cast(@strip($x) AS DOUBLE) END
