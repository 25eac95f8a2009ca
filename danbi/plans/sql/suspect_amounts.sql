WITH {{once}}, {{suspects}}
SELECT * FROM suspects
