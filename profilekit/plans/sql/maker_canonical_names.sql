-- Canonical maker by ordered substring rules on the noise-free maker text.
WITH t AS (
  SELECT entityId, makerDescription,
         nullif(array_to_string(list_filter(string_split(trim(regexp_replace(lower(makerDescription), '[^a-z0-9]+', ' ', 'g')), ' '),
             lambda w: w <> '' AND w NOT IN ('motors','motor','ltd','limited','pvt','private','india','automotive','vehicles',
                                           'vehicle','group','co','company','industries','corp','corporation','inc')), ' '), '') AS s
  FROM entities
), m AS (
  SELECT entityId, makerDescription,
         CASE WHEN s IS NULL THEN NULL
              WHEN contains(s, 'maruti') OR contains(s, 'suzuki') THEN 'maruti suzuki'
              WHEN contains(s, 'tata') OR contains(s, 'tat') THEN 'tata motors'
              WHEN contains(s, 'mahindra') OR contains(s, 'm&m') THEN 'mahindra'
              WHEN contains(s, 'ashok') AND contains(s, 'leyland') THEN 'ashok leyland'
              WHEN contains(s, 'bharat') AND contains(s, 'benz') THEN 'bharat benz'
              WHEN contains(s, 'hyundai') OR contains(s, 'hundai') THEN 'hyundai'
              WHEN contains(s, 'toyota') OR contains(s, 'kirloskar') THEN 'toyota'
              WHEN contains(s, 'volvo') THEN 'volvo'
              WHEN contains(s, 'honda') THEN 'honda'
              WHEN contains(s, 'isuzu') THEN 'isuzu'
              WHEN contains(s, 'force') THEN 'force motors'
              WHEN contains(s, 'eicher') THEN 'eicher'
              ELSE split_part(s, ' ', 1) END AS maker
  FROM t
)
SELECT entityId, makerDescription, CASE WHEN maker IN ('null', 'nan', 'none') THEN NULL ELSE maker END AS maker
FROM m
