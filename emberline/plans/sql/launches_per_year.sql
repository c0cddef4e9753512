SELECT CAST(year(timezone('UTC', time)) AS INTEGER) AS year, count(*) AS launches FROM process_launches GROUP BY 1
