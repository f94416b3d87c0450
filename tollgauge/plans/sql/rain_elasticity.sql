SELECT * FROM {rain_regression}
