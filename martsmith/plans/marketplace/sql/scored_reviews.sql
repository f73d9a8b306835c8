SELECT DISTINCT * EXCLUDE (times), times[1] AS created, times[2] AS answered
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{8} \d\d:\d\d:\d\d')
             THEN try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y%m%d %H:%M:%S', '%Y-%m-%d']) END
        FOR t IN [review_creation_date, review_answer_timestamp]
    ] AS times
    FROM mkt_reviews WHERE review_score IS NOT NULL
)
