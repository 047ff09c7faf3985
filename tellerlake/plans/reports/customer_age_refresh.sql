WITH ages AS (
    SELECT
        customer_id,
        year(ingest_datetime) - year(date_of_birth) AS year_span,
        year_span - (date_of_birth + to_years(year_span::INT) > ingest_datetime)::INT AS stored_age,
        customer_age AS refreshed_age,
        age_group AS refreshed_age_group
    FROM current_customers
)
SELECT
    customer_id, stored_age, refreshed_age,
    CASE
        WHEN stored_age < 18 THEN 'Minor'
        WHEN stored_age <= 30 THEN 'Young Adult'
        WHEN stored_age <= 50 THEN 'Adult'
        WHEN stored_age <= 65 THEN 'Mature'
        ELSE 'Senior'
    END AS stored_age_group,
    refreshed_age_group,
    stored_age_group != refreshed_age_group AS group_changed
FROM ages
WHERE stored_age != refreshed_age
