CASE WHEN weathercode = 0 THEN '맑음 ☀️'
     WHEN weathercode <= 3 THEN '구름 많음 ⛅'
     WHEN weathercode <= 49 THEN '안개 🌫️'
     WHEN weathercode <= 69 THEN '비 🌧️'
     WHEN weathercode <= 79 THEN '눈 🌨️'
     WHEN weathercode <= 82 THEN '소나기 🌦️'
     WHEN weathercode <= 99 THEN '뇌우 ⛈️'
     ELSE '알 수 없음' END
