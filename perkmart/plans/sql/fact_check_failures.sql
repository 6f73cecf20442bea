SELECT * FROM check_failures
