SELECT * FROM build_platform_ratings WHERE COLUMNS(*) IS NOT NULL
