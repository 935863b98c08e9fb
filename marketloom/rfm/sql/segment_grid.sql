SELECT segment, unnest(cells) AS cell
FROM (VALUES ('Champions', [55]),
             ('Loyal', [44, 45, 54]),
             ('At Risk', [24, 34, 35]),
             ('Can''t Lose Them', [15, 25]),
             ('Potential Loyalist', [31, 32, 33, 41, 42, 43]),
             ('Hibernating', [12, 13, 21, 22, 23]),
             ('Lost', [11]),
             ('Others', [14, 51, 52, 53])) AS grid(segment, cells)
