SELECT seq, tenant, array_to_string(list_transform(
    [hostname, order_id, creation_date, cancellation_date, cancellation_request_date, payment_id,
     payment_system, payment_system_name, order_status, order_status_description,
     coalesce(CAST(order_is_completed AS VARCHAR), 'null'), payment_date, payment_status,
     payment_method, card_issuer, card_brand, purchase_type, trx_type, trx_status, trx_response,
     message, CAST(success AS VARCHAR)],
    lambda cell: if(regexp_matches(cell, '[,"\n]'), '"' || replace(cell, '"', '""') || '"',
                    coalesce(cell, ''))), ',') AS record_start
FROM order_report
