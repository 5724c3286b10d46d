-- The JSON type of every listed field in each kind of body. TEXT takes any scalar.
SELECT kind, wanted, '$' || unnest(paths) AS path
FROM (VALUES
    ('order', 'BOOLEAN', ['.isCompleted']),
    ('order', 'ARRAY', ['.cancellationRequests', '.paymentData.transactions',
        '.paymentData.transactions[].payments']),
    ('order', 'OBJECT', ['.cancellationData', '.cancellationRequests[]', '.paymentData',
        '.paymentData.transactions[]', '.paymentData.transactions[].payments[]']),
    ('order', 'TEXT', ['.status', '.statusDescription', '.creationDate', '.hostname',
        '.cancellationData.CancellationDate', '.cancellationRequests[].cancellationRequestDate',
        '.paymentData.transactions[].payments[].id',
        '.paymentData.transactions[].payments[].paymentSystem',
        '.paymentData.transactions[].payments[].paymentSystemName']),
    ('payment', 'TEXT', ['.paymentDate', '.status', '.paymentMethod', '.cardIssuer', '.cardBrand',
        '.purchaseType', '.trxType', '.trxStatus', '.trxResponse', '.message']),
    ('user', 'BOOLEAN', ['.accountEnabled']),
    ('user', 'TEXT', ['.id', '.userPrincipalName', '.displayName', '.department', '.jobTitle',
        '.mail']),
    ('users', 'BOOLEAN', ['.value[].accountEnabled']),
    ('users', 'ARRAY', ['.value']),
    ('users', 'OBJECT', ['.value[]']),
    ('users', 'TEXT', ['.value[].id', '.value[].userPrincipalName', '.value[].displayName',
        '.value[].department', '.value[].jobTitle', '.value[].mail']),
    ('roles', 'ARRAY', ['.value']),
    ('roles', 'OBJECT', ['.value[]']),
    ('roles', 'TEXT', ['.value[].id', '.value[].displayName', '.value[].description']),
    ('listing', 'ARRAY', ['.items']),
    ('listing', 'OBJECT', ['.items[]']),
    ('listing', 'TEXT', ['.items[].name', '.items[].size', '.items[].contentType',
        '.items[].updated', '.items[].generation'])
) AS listed(kind, wanted, paths)
