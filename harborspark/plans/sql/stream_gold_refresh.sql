-- uses: gold_snapshot
SELECT * FROM gold_snapshot
