WITH states AS (
    SELECT id, changed_at, deleted,
           if(deleted, NULL, {'name': name, 'date': if(isnan(date), NULL, date),
                              'scaled_rating': if(isnan(scaled_rating), NULL,
                                  scaled_rating)}) AS state
    FROM movie_changes WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, (count(state) OVER timeline)::INT AS version, state.name, state.date,
       state.scaled_rating,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY id ORDER BY changed_at)
QUALIFY NOT deleted
