len([UNPACK(COLUMNS(*)::VARCHAR)]) - list_count([UNPACK(COLUMNS(*)::VARCHAR)])
