-- The market reference table as delivered.
SELECT market_id, market_code, market_name, region_name, currency FROM markets
