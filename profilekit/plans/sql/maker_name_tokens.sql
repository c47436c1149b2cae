-- Maker name normalised (lower-case, non a-z0-9 runs as one space) with noise words dropped.
SELECT entityId, makerDescription,
       nullif(array_to_string(list_filter(string_split(trim(regexp_replace(lower(makerDescription), '[^a-z0-9]+', ' ', 'g')), ' '),
           lambda t: t <> '' AND t NOT IN ('motors','motor','ltd','limited','pvt','private','india','automotive','vehicles',
                                         'vehicle','group','co','company','industries','corp','corporation','inc')), ' '), '') AS maker_tokens
FROM entities
