-- uses: gold_daily_movements
-- The stream must end where the full rebuild does.
SELECT * FROM gold_daily_movements
