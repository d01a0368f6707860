"""DuckDB SQL reference queries for the jobs in ``entities``, using the transitive closure of all pairwise links."""

from tidystay.functions.expressions_sql import clean_text, cast_if_matches

_COORDINATE = "-?[0-9]{1,3}([.][0-9]{1,15})?"

RELISTED_GROUPS = f"""
    WITH RECURSIVE adverts AS (
        SELECT id, host_id, {clean_text("name")} AS title,
            {cast_if_matches("latitude", _COORDINATE, "DECIMAL(20,15)")} AS lat,
            {cast_if_matches("longitude", _COORDINATE, "DECIMAL(20,15)")} AS lon
        FROM raw_listings WHERE id <> '' AND host_id <> '' AND title <> ''
    ),
    links AS (
        SELECT a.id AS one, b.id AS other FROM adverts a JOIN adverts b USING (host_id)
        WHERE if(a.id <> b.id AND abs(a.lat - b.lat) <= 0.001 AND abs(a.lon - b.lon) <= 0.001,
            levenshtein(a.title, b.title) <= 2, false)
    ),
    reached(id, member) AS (
        SELECT id, id FROM raw_listings WHERE id <> ''
        UNION SELECT id, other FROM reached JOIN links ON member = one
    )
    SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""

LINKED_HOSTS = """
    WITH RECURSIVE hosted AS (
        FROM (
            SELECT id, host_id FROM raw_listings UNION SELECT id, host_id FROM stored_listings
            UNION SELECT id, host_id FROM listing_feed
        )
        WHERE regexp_full_match(id, '[0-9]+') AND regexp_full_match(host_id, '[0-9]+')
    ),
    links AS (SELECT DISTINCT a.host_id AS one, b.host_id AS other FROM hosted a JOIN hosted b USING (id)),
    reached(host, member) AS (
        SELECT host_id, host_id FROM hosted UNION SELECT host, other FROM reached JOIN links ON member = one
    )
    SELECT host AS host_id, min(member) AS group_id, count(DISTINCT member) AS group_hosts,
        count(DISTINCT id) AS group_listings
    FROM reached JOIN hosted ON member = hosted.host_id GROUP BY host
"""
