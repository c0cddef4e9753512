SELECT process_image, launches, CAST(rank AS INTEGER) AS rank FROM (
  SELECT process_image, count(*) AS launches, row_number() OVER (ORDER BY count(*) DESC, process_image ASC) AS rank
  FROM process_launches WHERE process_image IS NOT NULL GROUP BY process_image) t WHERE rank <= 20
