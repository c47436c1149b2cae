-- Raw maker spellings that no maker rule recognises, with their fallback maker and vehicle count.
WITH c AS (SELECT makerDescription, count(*) AS vehicles FROM entities GROUP BY makerDescription),
t AS (
  SELECT makerDescription, vehicles,
         nullif(array_to_string(list_filter(string_split(trim(regexp_replace(lower(makerDescription), '[^a-z0-9]+', ' ', 'g')), ' '),
             lambda w: w <> '' AND w NOT IN ('motors','motor','ltd','limited','pvt','private','india','automotive','vehicles',
                                           'vehicle','group','co','company','industries','corp','corporation','inc')), ' '), '') AS s
  FROM c
)
SELECT makerDescription, s AS maker_tokens,
       CASE WHEN split_part(s, ' ', 1) IN ('null', 'nan', 'none') THEN NULL ELSE split_part(s, ' ', 1) END AS maker,
       vehicles
FROM t
WHERE s IS NOT NULL
  AND NOT (contains(s, 'maruti') OR contains(s, 'suzuki') OR contains(s, 'tata') OR contains(s, 'tat')
           OR contains(s, 'mahindra') OR contains(s, 'm&m') OR (contains(s, 'ashok') AND contains(s, 'leyland'))
           OR (contains(s, 'bharat') AND contains(s, 'benz')) OR contains(s, 'hyundai') OR contains(s, 'hundai')
           OR contains(s, 'toyota') OR contains(s, 'kirloskar') OR contains(s, 'volvo') OR contains(s, 'honda')
           OR contains(s, 'isuzu') OR contains(s, 'force') OR contains(s, 'eicher'))
