SELECT process_cmd, launches, CAST(rank AS INTEGER) AS rank FROM (
  SELECT process_cmd, count(*) AS launches, row_number() OVER (ORDER BY count(*) DESC, process_cmd ASC) AS rank
  FROM process_launches WHERE process_cmd IS NOT NULL GROUP BY process_cmd) t WHERE rank <= 500
