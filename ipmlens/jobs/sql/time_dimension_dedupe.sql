-- One row per time key.
SELECT DISTINCT tiempo_sk, anio, mes, trimestre FROM dim_tiempo
