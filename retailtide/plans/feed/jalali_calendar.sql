-- Every day of the Jalali years 1300 to 1499, counted out from one known new year.
WITH days AS (
    SELECT y, m, d, row_number() OVER (ORDER BY y, m, d) AS n
    FROM range(1300, 1500) years(y), range(1, 13) months(m), range(1, 32) days(d)
    WHERE d <= CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR (25 * y + 11) % 33 < 8 THEN 30 ELSE 29 END
)
SELECT DATE '2024-03-20' + (n - (SELECT n FROM days WHERE y = 1403 AND m = 1 AND d = 1))::INT AS date,
       printf('%04d-%02d-%02d', y, m, d) AS jalali_date,
       y::INT AS jalali_year, m::INT AS jalali_month, d::INT AS jalali_day
FROM days
