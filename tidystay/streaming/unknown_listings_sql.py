"""DuckDB SQL equivalent of the final output of the streaming job in ``unknown_listings``."""

STREAM_UNKNOWN_LISTINGS = """
    SELECT arrival_id, listing_id, date, received_at FROM calendar_feed c
    WHERE listing_id <> ''
        AND NOT EXISTS (FROM stored_listings WHERE id = listing_id)
        AND NOT EXISTS (
            FROM listing_feed l WHERE id = listing_id
                AND l.received_at BETWEEN c.received_at - INTERVAL 24 HOURS AND c.received_at + INTERVAL 24 HOURS
        )
"""
