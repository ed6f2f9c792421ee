-- The three training targets of every cleaned loan.
SELECT id_cliente, id_prestamo,
    if(estado IN ('Charged Off', 'Does not meet the credit policy. Status:Charged Off', 'Default'), 1, 0) AS target_pd,
    principal - imp_amortizado AS pendiente,
    if(principal = 0, NULL, least(greatest(pendiente / principal, 0), 1)) AS target_ead,
    if(pendiente = 0, 0, least(greatest(1 - imp_recuperado / pendiente, 0), 1)) AS target_lgd
FROM loan_clean
