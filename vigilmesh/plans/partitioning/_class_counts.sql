[
    count(*) FILTER (class_code = 0), count(*) FILTER (class_code = 1),
    count(*) FILTER (class_code = 2), count(*) FILTER (class_code = 3),
    count(*) FILTER (class_code = 4)
]
