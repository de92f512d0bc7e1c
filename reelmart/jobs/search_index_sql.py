"""The result of `search_index`, stated in DuckDB SQL."""

# DuckDB puts Korean syllables together again after stripping accents; the index does not.
FILM_SEARCH_INDEX = r"""
select lower(found) as word, film_id,
    count(*) filter (field = 'title') as title_count,
    count(*) filter (field = 'description') as description_count,
    count(*) over (partition by word) as films
from (
    select film_id, field, unnest(regexp_extract_all(strip_accents(text), '[\pL\p{Nd}]+')) as found
    from (unpivot film on title, description into name field value text)
)
group by word, film_id
"""
