SELECT path, regexp_replace(path, '/?[^/]*$', '') AS folder, string_split(path, '/')[-1] AS file_name
FROM disk_listing
