"""DuckDB SQL equivalent of the `search` report."""

FILM_TEXT_SEARCH = r"""
select film_id, title, count(*) as score
from (
    select film_id, title,
        unnest(regexp_split_to_array(concat(title, ' ', description), '[^\pL\pN]+')) as word
    from film
)
where lower(word) in ('lighthouse', 'smuggler', 'café')
group by all order by score desc, film_id limit 50
"""
