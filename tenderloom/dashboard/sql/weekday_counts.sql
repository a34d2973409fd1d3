-- with: contracts
SELECT
    weekday_no, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][weekday_no] AS weekday_name,
    count(idcontrato) AS contracts
FROM range(1, 8) AS week (weekday_no) LEFT JOIN contracts ON isodow(signed_on) = weekday_no
GROUP BY weekday_no
