"""Pure-Python reference implementation of Merkle trees, built level by level."""

import hashlib
from itertools import groupby


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes, fan_out):
    """Return the root hash and a proof for each input node, listing the left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fan_out
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        nodes = [
            sha256_hex(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return nodes[0], proofs


def build_proofs(rows, fan_out=3):
    """Return ``(id, leaf, subroot, root, proof)`` for each row. Rows must start with id and source."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            compute_leaf_hash(r),
        ),
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row[1])
    ]
    subtrees = [
        tree([compute_leaf_hash(row) for row in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row[0], compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root(node_hash, proof):
    for left, right in proof:
        node_hash = sha256_hex(left, node_hash, right)
    return node_hash
