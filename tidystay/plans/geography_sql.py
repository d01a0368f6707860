"""DuckDB SQL equivalents of the ``geography`` jobs, using a brute-force search of the official neighbourhoods."""

from tidystay.functions.expressions_sql import clean_text, parse_coordinate

NEIGHBOURHOOD_REPAIR = f"""
    WITH spellings AS (
        SELECT {clean_text("neighbourhood")} AS spelling, count(*) AS row_count
        FROM raw_listings WHERE spelling <> '' GROUP BY ALL
    )
    SELECT spelling, row_count, neighbourhood AS official_name, neighbourhood_group AS official_group,
        levenshtein(spelling, {clean_text("neighbourhood")})::INTEGER AS distance
    FROM spellings LEFT JOIN neighbourhoods ON levenshtein(spelling, {clean_text("neighbourhood")}) <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, official_name) = 1
"""

LOCATE_LISTINGS = f"""
    WITH points AS (
        SELECT DISTINCT id, latitude, longitude,
            radians({parse_coordinate("latitude", 90)}) AS lat, radians({parse_coordinate("longitude", 180)}) AS lon
        FROM raw_listings WHERE id <> ''
    )
    SELECT id, p.latitude, p.longitude, neighbourhood AS nearest_neighbourhood,
        neighbourhood_group AS nearest_group,
        2 * 6371 * asin(sqrt(least(1, sin((radians(n.latitude) - lat) / 2) ** 2
            + cos(lat) * cos(radians(n.latitude)) * sin((radians(n.longitude) - lon) / 2) ** 2))) AS distance_km,
        distance_km > 5 AS outside_region
    FROM points p JOIN neighbourhoods n ON lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, p.latitude, p.longitude ORDER BY distance_km, neighbourhood) = 1
"""
