SELECT hrgcode, COLUMNS('^(dt|trf|trim|ssem)_')
FROM typed_tariffs
WHERE origin = 'written'
