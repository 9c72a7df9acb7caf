-- Every day of the years that orders span.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), days AS (
    SELECT
        min(day) AS earliest,
        max(day) AS latest,
        unnest(generate_series(make_date(year(min(day)), 1, 1), make_date(year(max(day)), 12, 31),
            INTERVAL 1 DAY))::DATE AS d
    FROM lines
)
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d AS calendar_date,
    year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter,
    month(d)::INT AS calendar_month,
    dayofmonth(last_day(d))::INT AS days_in_month,
    isoyear(d)::INT AS iso_year,
    week(d)::INT AS week_of_year,
    date_trunc('week', d)::DATE AS week_start_date,
    isodow(d) > 5 AS is_weekend,
    d = last_day(d) AS is_month_end,
    make_date(year(d), 1, 1) < earliest OR make_date(year(d), 12, 31) > latest AS is_partial_year
FROM days
