-- Reference: calendar 2023-2025.
with dimd as (
    select cast(strftime(d, '%Y%m%d') as integer) as date_key, d as calendar_date, year(d) as year, quarter(d) as quarter,
        month(d) as month_number, rpad(strftime(d, '%B'), 9, ' ') as month_name, strftime(d, '%b') as month_abbr,
        weekofyear(d) as week_of_year, day(d) as day_of_month, dayofweek(d) as day_of_week,
        rpad(strftime(d, '%A'), 9, ' ') as day_name, dayofweek(d) in (0, 6) as is_weekend,
        d in (select holiday_date from public_holidays) as is_public_holiday, strftime(d, '%Y-%m') as year_month
    from (select cast(range as date) as d from range(date '2023-01-01', date '2026-01-01', interval 1 day))
)
select * from dimd
