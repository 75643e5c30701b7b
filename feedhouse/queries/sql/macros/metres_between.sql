2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians($x.latitude - $y.latitude) / 2), 2)
    + cos(radians($y.latitude)) * cos(radians($x.latitude)) * pow(sin(radians($x.longitude - $y.longitude) / 2), 2))))
