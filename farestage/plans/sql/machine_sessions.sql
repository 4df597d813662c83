WITH marked AS (
    SELECT
        *,
        issue_time > lag(issue_time) OVER (PARTITION BY etd_etm_no ORDER BY issue_time)
            + INTERVAL 30 MINUTES AS after_silence
    FROM @ticket_facts
    WHERE issue_time IS NOT NULL AND etd_etm_no IS NOT NULL
), numbered AS (
    SELECT
        *,
        sum(if(after_silence, 1, 0)) OVER (PARTITION BY etd_etm_no ORDER BY issue_time)
            AS session_no
    FROM marked
)
SELECT
    etd_etm_no AS machine_no,
    min(issue_time) AS first_issue,
    max(issue_time) AS last_issue,
    count(*) AS n_tickets,
    sum(paid) AS earning
FROM numbered
GROUP BY etd_etm_no, session_no
