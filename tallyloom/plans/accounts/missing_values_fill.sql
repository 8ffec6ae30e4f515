-- Missing values filled with constants or the column's mean.
WITH known AS (
    SELECT account_id, contact_name, if(isfinite(num_sites), num_sites, NULL) AS sites,
        if(isfinite(age), age, NULL) AS years_old, if(isfinite(total_purchase), total_purchase, NULL) AS purchase,
        account_manager::DOUBLE AS manager
    FROM agency_accounts
),
filled AS (
    SELECT account_id, coalesce(contact_name, 'No Name') AS contact_name, coalesce(sites, 0) AS num_sites,
        coalesce(years_old, avg(years_old) OVER ()) AS age, coalesce(purchase, avg(purchase) OVER ()) AS total_purchase,
        coalesce(manager, avg(manager) OVER ()) AS account_manager,
        list_count([length(known.contact_name), sites, years_old, purchase, manager]) AS present_before
    FROM known
)
SELECT * EXCLUDE (present_before),
    (2 + list_count([age, total_purchase, account_manager]) - present_before)::INTEGER AS filled_count
FROM filled
