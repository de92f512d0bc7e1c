"""DuckDB reference queries for the `listings` reports."""

from reelmart.plans.catalogue_sql import CATEGORY_REVENUE
from reelmart.plans.facts_sql import CATEGORY_NAMES, FULL_NAME, REVENUE, SALES

_CONTACT_COLUMNS = f"{FULL_NAME} as name, address.address, postal_code as zip_code, phone, city, country"

_FILMS_WITH_CAST = f"""
select film_id as fid, title, description, category, rental_rate as price, length, rating, actors
from film join {CATEGORY_NAMES} using (film_id) join (
    select film_id, string_agg(name, ', ' order by name) as actors
    from (select film_id, {{name}} as name from film_actor) group by film_id
) using (film_id)
"""

CUSTOMER_LIST = f"""
select customer_id as id, {_CONTACT_COLUMNS}, if(active, 'active', '') as notes, store_id as sid
from renter join address using (address_id)
"""

STAFF_LIST = f"""
select staff_id as id, {_CONTACT_COLUMNS}, store_id as sid from staff join address using (address_id)
"""

FILM_LIST = _FILMS_WITH_CAST.format(name=FULL_NAME)

NICER_BUT_SLOWER_FILM_LIST = _FILMS_WITH_CAST.format(
    name="upper(first_name[:1]) || lower(first_name[2:])"
    " || ' ' || upper(last_name[:1]) || lower(last_name[2:])"
)

SALES_BY_STORE = f"""
select shop.store_id, city || ',' || country as store, {FULL_NAME} as manager, total_sales
from (select store_id, {REVENUE} as total_sales from {SALES} group by store_id)
    join store as shop using (store_id) join address using (address_id)
    join staff on staff_id = manager_staff_id
order by country, city, shop.store_id
"""

SALES_BY_FILM_CATEGORY = f"""
select category, total_revenue as total_sales from ({CATEGORY_REVENUE})
order by total_sales desc, category
"""

ACTOR_INFO = """
with entries as (
    select distinct actor_id, first_name, last_name, category,
        category || ': ' || string_agg(title, ', ' order by title) as entry
    from film_actor join film using (film_id) join film_category using (film_id)
    group by actor_id, first_name, last_name, category_id, category
)
select actor_id, first_name, last_name,
    string_agg(entry, '; ' order by category, entry) as film_info
from (select distinct actor_id, first_name, last_name from film_actor)
    left join entries using (actor_id, first_name, last_name)
group by all
"""
