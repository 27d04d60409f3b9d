WITH reports AS (
    FROM primary_person
    WHERE crash_id NOTNULL AND unit_nbr NOTNULL AND prsn_nbr NOTNULL AND received_ts NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr, prsn_nbr, received_ts
        ORDER BY death_cnt DESC NULLS LAST, prsn_injry_sev_id DESC NULLS LAST
    ) = 1
), openings AS (
    FROM reports
    WINDOW earlier AS (PARTITION BY crash_id, unit_nbr, prsn_nbr ORDER BY received_ts)
    QUALIFY row_number() OVER earlier = 1
        OR death_cnt IS DISTINCT FROM lag(death_cnt) OVER earlier
        OR prsn_injry_sev_id IS DISTINCT FROM lag(prsn_injry_sev_id) OVER earlier
)
SELECT crash_id, unit_nbr, prsn_nbr, (row_number() OVER history)::INT AS version,
    prsn_injry_sev_id, death_cnt,
    received_ts AS valid_from, lead(received_ts) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY crash_id, unit_nbr, prsn_nbr ORDER BY received_ts)
