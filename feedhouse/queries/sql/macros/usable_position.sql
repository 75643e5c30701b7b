$x.latitude BETWEEN -90 AND 90 AND $x.longitude BETWEEN -180 AND 180 AND NOT ($x.latitude = 0 AND $x.longitude = 0)
