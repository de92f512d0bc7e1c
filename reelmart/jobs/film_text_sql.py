"""DuckDB SQL reference queries for the `film_text` jobs."""


def _apply_edits_sql(*ops: str) -> str:
    return f"""
    with acting as (
        from film_changes
        where op in {list(ops)} and (
            op <> 'update' or old_film_id <> new_film_id or old_title <> new_title
            or old_description <> new_description
        )
    ), history as (
        select film_id, title, description, null as seq, true as kept from film
        union all
        select new_film_id, new_title, new_description, seq, true from acting where op <> 'delete'
        union all
        select old_film_id, null, null, seq, false from acting where op <> 'insert'
    )
    select film_id, title, description from history where film_id is not null
    qualify kept
        and row_number() over (partition by film_id order by seq desc nulls last, kept desc) = 1
    """


FILM_TEXT_SYNC = _apply_edits_sql("insert", "update", "delete")
FILM_TEXT_INSERT = _apply_edits_sql("insert")
FILM_TEXT_DELETE = _apply_edits_sql("delete")

FILM_TEXT_UPDATE = """
with recursive acting as (
    from film_changes
    where op = 'update' and new_film_id is not null and (
        old_film_id <> new_film_id or old_title <> new_title or old_description <> new_description
    )
), walk as (
    select film_id, null::bigint as seq from film
    union
    select arg_min(new_film_id, acting.seq), min(acting.seq)
    from walk join acting on old_film_id = film_id and (walk.seq is null or acting.seq > walk.seq)
    group by film_id, walk.seq
), ends as (
    select film_id, max(seq) as seq from walk
    where not exists (
        from acting where old_film_id = film_id and (walk.seq is null or acting.seq > walk.seq)
    )
    group by film_id
)
select film_id, title, description from ends join film using (film_id) where seq is null
union
select film_id, new_title, new_description from ends join acting using (seq)
"""
