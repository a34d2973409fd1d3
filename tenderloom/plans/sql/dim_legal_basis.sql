-- with: flat
SELECT row_number() OVER (ORDER BY min(src_ord)) AS idfundamentacao, fundamentacao FROM flat GROUP BY fundamentacao
