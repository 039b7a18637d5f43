SELECT DISTINCT file_name,
       split_part(split_part(replace(file_name, 'MM_CLD_Match_', ''), 'MatchFile', 1), 'Matchfile', 1) AS table_name
FROM match_lines
