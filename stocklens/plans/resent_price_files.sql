-- Price files whose multiset of lines repeats an earlier delivered file.
WITH c AS (
    SELECT file_name, max(arrived_at) AS arrived_at,
           list_sort(list(line)) AS content
    FROM price_lines GROUP BY file_name
),
o AS (
    SELECT content, arg_min(file_name, (arrived_at, file_name)) AS original_file,
           min(arrived_at) AS original_arrived_at
    FROM c GROUP BY content
)
SELECT c.file_name, o.original_file, c.arrived_at, o.original_arrived_at
FROM c JOIN o ON c.content = o.content
WHERE c.file_name <> o.original_file
