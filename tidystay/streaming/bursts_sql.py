"""DuckDB SQL equivalent of the final output of the streaming job in ``bursts``."""

STREAM_UPDATE_BURSTS = """
    WITH pauses AS (
        SELECT *, received_at - lag(received_at) OVER (PARTITION BY listing_id ORDER BY received_at) AS pause
        FROM calendar_feed WHERE listing_id <> ''
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY listing_id ORDER BY received_at) AS burst
        FROM pauses
    )
    SELECT listing_id, min(received_at) AS burst_start, max(received_at) AS burst_end,
        count(*) AS row_count, count(DISTINCT coalesce(date, '')) AS nights
    FROM numbered GROUP BY listing_id, burst
"""
