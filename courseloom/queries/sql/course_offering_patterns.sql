WITH terms AS (
    SELECT site_id, list(DISTINCT term_id ORDER BY term_id) AS calendar FROM enrollment GROUP BY ALL
), courses AS (
    SELECT site_id, subject, number, list(DISTINCT term_id ORDER BY term_id) AS offered
    FROM enrollment WHERE subject IS NOT NULL AND number IS NOT NULL GROUP BY ALL
)
SELECT site_id, subject, number, offered[1] AS first_term, offered[-1] AS last_term,
    len(offered) AS n_terms,
    len([t FOR t IN offered IF t LIKE '%01']) AS n_spring,
    len([t FOR t IN offered IF t LIKE '%06']) AS n_summer,
    len([t FOR t IN offered IF t LIKE '%09']) AS n_fall,
    coalesce(list_max([len([t FOR t IN calendar IF t > offered[i] AND t < offered[i + 1]])
        FOR i IN range(1, len(offered))]), 0) AS longest_gap,
    len([t FOR t IN calendar IF t > offered[-1]]) AS terms_since
FROM courses JOIN terms USING (site_id)
