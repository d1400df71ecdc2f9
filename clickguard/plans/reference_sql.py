"""Building blocks of the reference SQL (DuckDB dialect) that the jobs are tested against.

Each job module keeps the SQL of what it computes next to its code; these are
the shared pieces: the parsing rules, the valid catalog, the blocklist filter
and the spam rules, written once in plain SQL over the tables by name.
"""

WS = "[ \\t\\n\\x0B\\f\\r]"
NON_BLANK = "[^\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}]"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def item_id_sql(x: str) -> str:
    s = strip_ws(x)
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def epoch_sql(x: str) -> str:
    s = strip_ws(x)
    digits = f"CAST(regexp_extract({s}, '^-?0*([0-9]{{1,12}})', 1) AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '-?0*[0-9]{{1,12}}(\\.[0-9]+)?') THEN "
        f"CASE WHEN starts_with({s}, '-') THEN -{digits} - "
        f"(CASE WHEN regexp_matches({s}, '\\.[0-9]*[1-9]') THEN 1 ELSE 0 END) "
        f"ELSE {digits} END END)"
    )


def stars_sql(x: str) -> str:
    s = strip_ws(x)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]') THEN CAST({s} AS INTEGER) END)"


def non_blank_sql(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{NON_BLANK}'), false)"


def spam_flags_sql(title: str = "review_title", text: str = "review_text") -> dict:
    t = f"(coalesce({title}, '') || ' ' || coalesce({text}, ''))"
    low = f"lower({t})"
    letters = f"length(regexp_replace({t}, '[^A-Za-z]', '', 'g'))"
    upper = f"length(regexp_replace({t}, '[^A-Z]', '', 'g'))"
    return {
        "link": f"(contains({low}, 'http://') OR contains({low}, 'https://') OR contains({low}, 'www.'))",
        "phrase": (
            f"(contains({low}, 'buy now') OR contains({low}, 'click here') OR "
            f"contains({low}, 'free money') OR contains({low}, 'limited offer'))"
        ),
        "symbols": f"regexp_matches({t}, '[!$%&*#]{{3,}}')",
        "shouting": f"({letters} >= 10 AND {upper} * 2 > {letters})",
    }


def spam_any_sql() -> str:
    return "(" + " OR ".join(spam_flags_sql().values()) + ")"


def spam_reasons_sql() -> str:
    parts = ", ".join(f"CASE WHEN {flag} THEN '{name}' END" for name, flag in spam_flags_sql().items())
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


PARSED_VIEWS = f"""parsed_views AS (
  SELECT record_id, arrival_ts, {item_id_sql('item_id')} AS item_id, {epoch_sql('date_timestamp')} AS epoch_s,
         device_type, ip
  FROM view_log)"""

PARSED_REVIEWS = f"""parsed_reviews AS (
  SELECT record_id, arrival_ts, {item_id_sql('item_id')} AS item_id, {epoch_sql('date_timestamp')} AS epoch_s,
         device_type, ip, review_title, review_text, {stars_sql('stars')} AS stars
  FROM review_log)"""

VALID_ITEMS = """valid_items AS (
  SELECT item_id, rtrim(title) AS title, description, rtrim(category) AS category
  FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM catalog_rows) c
  WHERE n = 1 AND title IS NOT NULL AND category IS NOT NULL
    AND length(rtrim(title)) BETWEEN 1 AND 50 AND length(rtrim(category)) BETWEEN 1 AND 50)"""

KEPT_VIEWS = """kept_views AS (SELECT * FROM view_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist))"""
KEPT_REVIEWS = """kept_reviews AS (SELECT * FROM review_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist))"""
KEPT_VIEWS_SUBQUERY = "(SELECT * FROM view_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist))"
KEPT_REVIEWS_SUBQUERY = "(SELECT * FROM review_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist))"

IP_SECONDS = """ip_seconds AS (
  SELECT ip, epoch_s AS bucket_start, count(*) AS amount
  FROM parsed_views WHERE ip IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL)"""

IP_HOURS = """ip_hours AS (
  SELECT ip, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS bucket_start, count(*) AS amount
  FROM parsed_views WHERE ip IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL)"""

IP_SPANS = """ip_spans AS (
  SELECT ip, count(*) AS views, max(epoch_s) - min(epoch_s) + 1 AS span_s
  FROM parsed_views WHERE ip IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ip)"""


def rated_sql(source: str) -> str:
    """Rated reviews (item_id, stars) from a table or CTE of landed reviews."""
    return f"""rated AS (
  SELECT {item_id_sql('item_id')} AS item_id, {stars_sql('stars')} AS stars
  FROM {source}
  WHERE {non_blank_sql('review_title')} AND {non_blank_sql('review_text')} AND NOT {spam_any_sql()})"""


def ratings_sql(source: str) -> str:
    return f"""WITH {rated_sql(source)}
SELECT item_id, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM rated WHERE item_id IS NOT NULL AND stars IS NOT NULL GROUP BY item_id"""


def top_items_sql(source: str) -> str:
    return f"""WITH counts AS (
  SELECT {item_id_sql('item_id')} AS item_id, count(*) AS views FROM {source} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY views DESC, item_id) AS INTEGER) AS rank, item_id, views
FROM counts WHERE item_id IS NOT NULL ORDER BY views DESC, item_id LIMIT 10"""


def top_categories_sql(source: str) -> str:
    return f"""WITH {VALID_ITEMS},
counts AS (SELECT {item_id_sql('item_id')} AS item_id, count(*) AS views FROM {source} GROUP BY 1),
cats AS (SELECT category, sum(views)::BIGINT AS views FROM counts JOIN valid_items USING (item_id) GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY views DESC, category) AS INTEGER) AS rank, category, views
FROM cats ORDER BY views DESC, category LIMIT 10"""


def device_sql(source: str) -> str:
    return f"""SELECT device_type, count(*) AS views, count(*) / sum(count(*)) OVER () AS share
FROM {source} GROUP BY device_type"""
