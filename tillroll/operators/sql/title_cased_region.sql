array_to_string(
    list_transform(
        string_split(trim(region, ' '), ' '), lambda word: upper(word[1:1]) || lower(word[2:])
    ),
    ' '
)
