SELECT zone, dataType, plotLabel, count(*) FILTER (occupied) AS readings_occupied, count(*) FILTER (NOT occupied) AS readings_vacant,
  avg(number) FILTER (occupied) AS mean_occupied, avg(number) FILTER (NOT occupied) AS mean_vacant
FROM judged GROUP BY ALL
