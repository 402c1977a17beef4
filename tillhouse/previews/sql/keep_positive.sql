-- uses: cast_columns
SELECT * FROM cast_columns WHERE quantity > 0 AND price > 0
