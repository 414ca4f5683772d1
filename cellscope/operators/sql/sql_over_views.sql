SELECT m.eci, count(*) AS paired_rows, count(s.eci) AS listed_pairs
FROM measurements m LEFT JOIN sites s ON m.eci = s.eci
GROUP BY m.eci
