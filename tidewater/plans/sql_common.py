"""Reference SQL fragments, in DuckDB's dialect, for checking the reports.

Each report module keeps the reference SQL of its own results beside its
code; these are the common steps they start from. They spell out the same
rules as ``tidewater.plans.retail``: the latest delivery per line with
quantity >= 1, exact DECIMAL(18,6) line amounts, canonical spellings.
"""

CANONICAL_REGION = """CASE lower(trim({col}))
    WHEN 'north america' THEN 'North America' WHEN 'europe' THEN 'Europe'
    WHEN 'asia pacific' THEN 'Asia Pacific' WHEN 'latin america' THEN 'Latin America'
    WHEN 'middle east & africa' THEN 'Middle East & Africa' END"""

CANONICAL_CHANNEL = """CASE lower(trim({col}))
    WHEN 'online' THEN 'Online' WHEN 'in-store' THEN 'In-Store'
    WHEN 'mobile' THEN 'Mobile' WHEN 'partner' THEN 'Partner' END"""


def half_up(expr: str, places: int) -> str:
    """Half-up rounding of a double by its decimal digits."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def ratio(num: str, den: str, places: int, scale: float = 1.0) -> str:
    """``num / den * scale`` rounded half-up with whole numbers only, so that no tie is lost."""
    n, d = (f"CAST(CAST({x} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)" for x in (num, den))
    ups = 2 * 10 ** places * int(scale)
    return (f"(sign({n}) * sign({d}) * CAST((abs({n}) * {ups} + abs({d})) // (2 * nullif(abs({d}), 0)) AS DOUBLE)"
            f" / {float(10 ** places)})")


def money(expr: str, places: int = 2) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,6)), {places}) AS DOUBLE)"


LATEST_LINES = """latest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM order_lines) WHERE rn = 1)"""

CLEAN_LINES = LATEST_LINES + """,
clean_lines AS (
    SELECT * EXCLUDE (status, channel),
        CAST(order_ts AS DATE) AS order_date,
        lower(trim(status)) AS status,
        """ + CANONICAL_CHANNEL.format(col="channel") + """ AS channel,
        CAST(CAST(quantity AS DOUBLE) * unit_price * (1.0 - coalesce(discount_pct, 0.0) / 100.0)
             AS DECIMAL(18,6)) AS net
    FROM latest_lines WHERE quantity >= 1),
completed_lines AS (SELECT * FROM clean_lines WHERE status = 'completed'),
customers AS (
    SELECT customer_id, trim(full_name) AS full_name, segment,
        """ + CANONICAL_REGION.format(col="region") + """ AS region
    FROM customer_profiles)"""

SALES = CLEAN_LINES + """,
sales AS (
    SELECT l.*, c.region, c.segment, p.category, p.department,
        CAST(CAST(l.quantity AS DOUBLE) * coalesce(p.unit_cost, 0.0) AS DECIMAL(18,6)) AS cost,
        l.net - CAST(CAST(l.quantity AS DOUBLE) * coalesce(p.unit_cost, 0.0) AS DECIMAL(18,6)) AS profit
    FROM completed_lines l
    LEFT JOIN customers c USING (customer_id)
    LEFT JOIN products p USING (product_id))"""
