"""DuckDB reference queries for the `audits` reports."""

from collections.abc import Iterator

from reelmart.sources.schema import FOREIGN_KEYS, CHANGELOG_SPECS, SNAPSHOT_SPECS
from reelmart.sources.spec import TableSpec


def domain_violation_conditions(spec: TableSpec) -> Iterator[tuple[str, str, str]]:
    """Yield the column, rule and SQL violation predicate for each domain constraint of a table."""
    for field in spec.fields:
        column = f"{spec.name}.{field.name}"
        if field.max_length:
            yield field.name, "length", f"length({column}) > {field.max_length}"
        if field.bounds:
            yield field.name, "range", f"{column} < {field.bounds[0]} or {column} > {field.bounds[1]}"
        if field.members:
            list_expr = column if field.dtype.typeName() == "array" else f"[{column}]"
            yield field.name, "member", f"not list_has_all({list(field.members)}, {list_expr})"


AUDIT_UNIQUE_KEYS = "union all".join(
    f"""
    select '{spec.name}' as table_name, '{kind}' as constraint_name, count(*) as violations,
        coalesce(sum(copies - 1), 0)::bigint as surplus_rows
    from (
        select count(*) as copies from (select {", ".join(key)} from {spec.name})
        where columns(*) is not null group by {", ".join(key)} having copies > 1
    )
    """
    for spec in (*SNAPSHOT_SPECS, *CHANGELOG_SPECS)
    for kind, key in (("primary", spec.key), ("unique", spec.unique))
    if key
)

AUDIT_FOREIGN_KEYS = "union all".join(f"""
    select '{fk.child}' as table_name, '{fk.column}' as constraint_name,
        '{fk.parent}' as parent_table, count({fk.column}) as violations
    from {fk.child} where {fk.column} not in (select {fk.parent_key} from {fk.parent})
    """ for fk in FOREIGN_KEYS)

_DOMAIN_RULES = [
    *(
        (spec.name, *check)
        for spec in SNAPSHOT_SPECS
        for check in domain_violation_conditions(spec)
    ),
    *(
        (
            "rental_changes",
            name,
            "not_null",
            f"{name} is null and op in ('insert', 'update')",
        )
        for name in ("rental_date", "inventory_id", "customer_id", "staff_id")
    ),
]

AUDIT_DOMAINS = "union all".join(f"""
    select '{table}' as table_name, '{name}' as column_name, '{rule}' as rule,
        count(*) as violations
    from {table} where {condition}
    """ for table, name, rule, condition in _DOMAIN_RULES)

AUDIT_LOOKUP_KEYS = "union all".join(
    f"""
    select '{lookup}' as table_name, 'primary' as constraint_name, count(*) as violations,
        coalesce(sum(forms - 1), 0)::bigint as surplus_rows
    from (select count(distinct ({columns})) as forms from {table} group by {lookup}_id)
    where forms > 1
    """
    for lookup, table, columns in (
        ("actor", "film_actor", "first_name, last_name"),
        ("category", "film_category", "category"),
        ("city", "address", "city, country_id"),
        ("country", "address", "country"),
    )
)

DOUBLE_CHARGES = """
select customer_id, rental_id, amount, payment_date, min(payment_id) as first_payment_id,
    count(*) as entries, (sum(amount) - min(amount))::decimal(18, 2) as overcharged
from payment where amount > 0 group by all having entries > 1
"""

RESTRICT_DELETE = """
with requested as (
    select 'renter' as parent_table, customer_id as parent_key from renter where not active
    union
    select 'film', old_film_id from film_changes where op = 'delete' and old_film_id is not null
), children as (
    select 'renter' as parent_table, customer_id as parent_key, 1 as child from rental
    union all select 'renter', customer_id, 1 from payment
    union all select 'film', film_id, 1 from inventory
    union all select 'film', film_id, 1 from film_actor
    union all select 'film', film_id, 1 from film_category
)
select parent_table, parent_key, count(child) as child_rows, count(child) > 0 as blocked
from requested left join children using (parent_table, parent_key) group by all
"""
