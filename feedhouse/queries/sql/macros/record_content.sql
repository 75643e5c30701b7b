[UNPACK(COLUMNS(* EXCLUDE (row_no, fetched_at)))]
