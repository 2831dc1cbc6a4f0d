-- Each label text with its labels as a map, its bucket bound, and its text without that bound.
-- uses: stored_samples
WITH split AS (
    SELECT DISTINCT label_text, regexp_extract_all(label_text, '[^=,]+="(?:[^"\\]|\\.)*"') AS pairs
    FROM stored_samples
)
SELECT label_text,
       map([split_part(pair, '=', 1) FOR pair IN pairs], [
           array_to_string([
               CASE piece WHEN '\n' THEN chr(10) ELSE right(piece, 1) END
               FOR piece IN regexp_extract_all(pair[strpos(pair, '"') + 1:-2], '\\.|[^\\]')
           ], '') FOR pair IN pairs
       ]) AS labels,
       CASE WHEN regexp_full_match(labels['le'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|\+Inf')
            THEN try_cast(labels['le'] AS DOUBLE) END AS bound,
       coalesce(array_to_string([pair FOR pair IN pairs IF pair NOT LIKE 'le=%'], ','), '') AS without_le,
       coalesce(labels['handler'], '') AS handler,
       coalesce(labels['status'], '') AS status,
       CASE WHEN regexp_full_match(labels['id'], '/docker/[a-f0-9]{12,}')
            THEN labels['id'][9:20] END AS short_id
FROM split
