-- Stripped bodies without tokens longer than 15 characters.
SELECT record_id,
  array_to_string(list_filter(string_split(rtrim(regexp_replace(body, '[^A-Za-z0-9 ]', '', 'g'), ' '), ' '),
                              lambda t: length(t) <= 15), ' ') AS comment
FROM scored_comments WHERE body IS NOT NULL
