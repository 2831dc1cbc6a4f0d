-- uses: distinct_scrapes
WITH lines AS (
    SELECT job, instance, ts, generate_subscripts(parts, 1)::INT AS line_no,
           trim(unnest(parts), ' ' || chr(9)) AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM distinct_scrapes WHERE ok)
), pieces AS (
    SELECT *,
           regexp_extract(
               line,
               '^([a-zA-Z_:][\w:]*)(?:\{(.*)\})?[ \t]+'
                   || '([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|\+Inf|-Inf)(?:[ \t]+[+-]?\d+)?$',
               ['metric', 'labels', 'value']
           ) AS part,
           regexp_extract_all(part['labels'], '[a-zA-Z_]\w*="(?:[^"\\]|\\[\\"n])*"') AS pairs,
           array_to_string(pairs, ',') AS rejoined,
           part['metric'] <> ''
               AND (part['labels'] = '' OR (len(pairs) > 0 AND part['labels'] IN (rejoined, rejoined || ',')))
               AND list_unique([split_part(pair, '=', 1) FOR pair IN pairs]) = len(pairs) AS well_formed
    FROM lines WHERE line <> '' AND line NOT LIKE '#%'
), sorted AS (
    SELECT *, list_sort([
        (split_part(pair, '=', 1), pair) FOR pair IN pairs IF NOT regexp_full_match(pair, '\w+=""')
    ]) AS named
    FROM pieces
)
SELECT job, instance, ts, line_no, well_formed,
       CASE WHEN well_formed THEN part['metric'] END AS metric,
       CASE WHEN well_formed THEN coalesce(array_to_string([p[2] FOR p IN named], ','), '') END AS label_text,
       CASE WHEN well_formed THEN try_cast(part['value'] AS DOUBLE) END AS value
FROM sorted
