"""DuckDB SQL reference queries for the `film_changes` jobs."""

# SQL type and default value for each numeric JSON field of an inserted film.
_NUMERIC_FIELDS = {
    "release_year": ("int", "null"),
    "language_id": ("bigint", "null"),
    "original_language_id": ("bigint", "null"),
    "rental_duration": ("int", "'3'"),
    "rental_rate": ("decimal(4, 2)", "'4.99'"),
    "length": ("int", "null"),
    "replacement_cost": ("decimal(5, 2)", "'19.99'"),
}


def _text_field_sql(key: str, default: str = "null") -> str:
    return f"if(json_exists(fields, '$.{key}'), fields ->> '$.{key}', {default})"


def _numeric_field_sql(key: str) -> str:
    sql_type, default = _NUMERIC_FIELDS[key]
    pattern = r"[+-]?\d+(\.\d+)?" if sql_type.startswith("decimal") else r"[+-]?\d+"
    text_expr = _text_field_sql(key, default)
    return f"if({text_expr} similar to '{pattern}', try_cast({text_expr} as {sql_type}), null)"


CONFORM_TABLE = f"""
select seq, new_film_id as film_id, new_title as title, new_description as description,
    {", ".join(f"{_numeric_field_sql(key)} as {key}" for key in _NUMERIC_FIELDS)},
    {_text_field_sql("rating", "'G'")} as rating,
    if({_text_field_sql("special_features")} = '', [], string_split({_text_field_sql("special_features")}, ','))
        as special_features,
    changed_at as last_update
from (
    select distinct *, try_cast(coalesce(new_fields, '{{}}') as json) as fields
    from film_changes where op = 'insert'
)
where json_type(fields) = 'OBJECT'
    {" ".join(f"and ({_text_field_sql(key)} is null or {_numeric_field_sql(key)} is not null)" for key in _NUMERIC_FIELDS)}
"""

CASCADE_KEY_UPDATE = """
with recursive moves as (
    select distinct seq, old_film_id, new_film_id from film_changes
    where op = 'update' and old_film_id <> new_film_id
), walk as (
    select old_film_id as origin, min(seq) as seq, arg_min(new_film_id, seq) as reached
    from moves group by old_film_id
    union all
    select origin, min(moves.seq), arg_min(new_film_id, moves.seq)
    from walk join moves on old_film_id = reached and moves.seq > walk.seq group by origin
), children as (
    select 'inventory' as table_name, inventory_id as child_id, film_id as origin from inventory
    union all select 'film_actor', actor_id, film_id from film_actor
    union all select 'film_category', category_id, film_id from film_category
)
select table_name, child_id, origin as old_film_id, new_film_id
from children join (select origin, arg_max(reached, seq) as new_film_id from walk group by origin)
    using (origin)
where origin <> new_film_id
"""
