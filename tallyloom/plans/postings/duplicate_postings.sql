-- Each advert's place among the adverts for the same vacancy.
SELECT job_id, count(*) OVER vacancy AS copies,
    row_number() OVER (vacancy ORDER BY job_id) > 1 AS repeats_earlier,
    row_number() OVER (vacancy ORDER BY job_id DESC) > 1 AS repeats_later,
    count(*) OVER vacancy > 1 AS is_repeated
FROM job_details
WINDOW vacancy AS (PARTITION BY employer_id, job_title, location_name)
