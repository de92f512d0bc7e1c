"""Reference DuckDB SQL for the final result of `film_text`."""

from reelmart.jobs.film_text_sql import FILM_TEXT_SYNC

FILM_TEXT_SYNC_STREAM = FILM_TEXT_SYNC
