"""DuckDB SQL reference query for the job in ``export``, assuming a lossless CSV round trip."""

from tidystay.profiles import ALL_TABLES

EXPORT_DELIVERIES = " UNION ALL ".join(f"""
    SELECT '{profile.name}' AS table_name, count(*) AS rows_delivered, count(*) AS rows_read_back, true AS passed
    FROM raw_{profile.dataset}
    """ for profile in ALL_TABLES)
