SELECT * FROM (
    VALUES ('queue', 1.5::DOUBLE, true), ('non_queue', 1, false), ('strong_non_queue', 1.5, false)
) rules(screen, min_power, at_limit)
