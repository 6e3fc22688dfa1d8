SELECT fiscal_year, pub_type, count(*) AS works, avg(days) AS mean_days,
    list_sort(list(days))[(works + 1) // 2]::INT AS median_days,
    list_sort(list(days))[(9 * works + 9) // 10]::INT AS p90_days
FROM (
    SELECT (year(sent) + (month(sent) >= 10)::INT)::INT AS fiscal_year,
        coalesce(lower(rtrim(pub_type, ' ')), 'unknown') AS pub_type, sent - reporting_date AS days
    FROM publications
    JOIN (SELECT pub_id, min(date_stamp) AS sent FROM submission_ledger GROUP BY 1) USING (pub_id))
WHERE days IS NOT NULL
GROUP BY fiscal_year, pub_type
